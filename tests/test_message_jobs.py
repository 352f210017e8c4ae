"""The quarantine and producer jobs checked on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from cirrus.operators import ingest
from cirrus.plans import ingest as jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_poll_messages_decode_to_the_derived_events(spark, scale, tmp_path):
    folder = data_dir(scale)
    msgs = jobs.poll_weather_events(spark, folder, out_dir=str(tmp_path / "poll"))
    envelope = msgs.select("topic", F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"), "key", "value",
                           F.lit(None).cast("timestamp").alias("timestamp"))
    routed = ingest.route_messages(envelope)
    obs = ingest.decode_messages(routed, "observation")
    fc = ingest.decode_messages(routed, "forecast")
    assert obs.filter(F.col("error").isNotNull()).count() == 0
    assert fc.filter(F.col("error").isNotNull()).count() == 0
    polled = (jobs.run_read_city_list(spark, folder).select("city", "state").distinct()
              .join(jobs.run_resolve_city_coordinates(spark, folder).select("city").distinct(),
                    "city", "left_semi"))
    derived_obs = jobs.run_derive_observation_events(spark, folder).join(
        polled, ["city", "state"], "left_semi")
    derived_fc = jobs.run_derive_forecast_events(spark, folder).join(
        polled, ["city", "state"], "left_semi")
    obs_cols = list(ingest.OBS_FIELDS)
    fc_cols = list(ingest.FC_FIELDS)
    assert obs.select(*obs_cols).exceptAll(derived_obs.select(*obs_cols)).count() == 0
    assert derived_obs.select(*obs_cols).exceptAll(obs.select(*obs_cols)).count() == 0
    assert fc.select(*fc_cols).exceptAll(derived_fc.select(*fc_cols)).count() == 0
    assert derived_fc.select(*fc_cols).exceptAll(fc.select(*fc_cols)).count() == 0
    keys = msgs.select("key").distinct().collect()
    assert all(", " not in k.key for k in keys)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_every_routed_message(spark, scale):
    from cirrus.sources.tables import read_table

    routed = ingest.route_messages(read_table(spark, data_dir(scale), "weather_messages"))
    rejected = ingest.rejected_messages(routed)
    for kind, topic in (("observation", "weather.current"),
                        ("forecast", "weather.forecast_comparison")):
        total = routed.filter(F.col("route") == kind).count()
        accepted = ingest.accepted_events(routed, kind).count()
        refused = rejected.filter(F.col("topic") == topic).count()
        assert accepted + refused == total
