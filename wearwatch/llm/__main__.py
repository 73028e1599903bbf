"""Run a corpus job: ``python -m wearwatch.llm <job> <input folder>``."""

from wearwatch.cli import main
from wearwatch.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
