from lumenfold.cli import main

main()
