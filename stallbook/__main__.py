"""Run a job with `python -m stallbook`, or by passing this file to `spark-submit`."""

from stallbook.cli import main

if __name__ == "__main__":
    main()
