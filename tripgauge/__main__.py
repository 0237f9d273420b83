from tripgauge.cli import main

main()
