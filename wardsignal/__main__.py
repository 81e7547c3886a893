from wardsignal.cli import main

main()
