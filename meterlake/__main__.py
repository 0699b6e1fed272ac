from meterlake.cli import main

main()
