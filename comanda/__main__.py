"""Entry point for `python -m comanda` and for `spark-submit`."""

from comanda.cli import main

if __name__ == "__main__":
    main()
