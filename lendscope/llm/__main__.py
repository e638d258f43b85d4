"""Command-line entry point for the corpus jobs: `python -m lendscope.llm JOB DATA_DIR [options]`."""

from lendscope.cli import main
from lendscope.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
