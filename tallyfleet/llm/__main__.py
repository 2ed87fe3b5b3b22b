"""Run a corpus job: python -m tallyfleet.llm JOB DATA_DIR."""

from tallyfleet.cli import main
from tallyfleet.jobs import get_module_jobs
from tallyfleet.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
