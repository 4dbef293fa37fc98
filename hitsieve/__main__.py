from hitsieve.cli import main

main()
