from cirrus.cli import main

main()
