from nightaudit.cli.refresh import main

if __name__ == "__main__":
    main()
