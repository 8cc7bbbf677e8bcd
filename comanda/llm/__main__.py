"""Run a corpus job: `python -m comanda.llm JOB FOLDER OUTPUT`."""

from comanda.llm.cli import main

if __name__ == "__main__":
    main()
