from ratoon.cli import main

main()
