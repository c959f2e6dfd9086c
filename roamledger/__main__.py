from roamledger.cli import main

main()
