from starmart.cli import main

main()
