from staycourse.cli import main

main()
