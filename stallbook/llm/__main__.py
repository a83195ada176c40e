"""Command-line entry point for the corpus jobs: `python -m stallbook.llm JOB DATA_DIR`."""

from stallbook.cli import main
from stallbook.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
