"""CLI entry point for the corpus jobs: ``python -m panelcast.llm JOB DATA_DIR [options]``."""

from panelcast.cli import main
from panelcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
