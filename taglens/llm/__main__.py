"""Run a text job from the command line: `python -m taglens.llm balanced_mix DATA_DIR`."""

from taglens.cli import collect_jobs, main
from taglens.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
