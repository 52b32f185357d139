"""Run one corpus job from the command line: ``python -m matchloom.llm equal_documents <source>``."""

from matchloom import cli
from matchloom.llm import jobs

if __name__ == "__main__":
    cli.main(
        jobs={
            name: job
            for name, job in cli.discover_jobs([jobs]).items()
            if job is not jobs.tokenize_and_verify
        }
    )
