"""Entry point of ``python -m tastegrid.llm``."""

from tastegrid.cli import discover_jobs, main
from tastegrid.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
