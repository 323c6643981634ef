"""``python -m tallyhouse.llm JOB --input-dir ...`` runs one corpus job."""

from tallyhouse.cli import main
from tallyhouse.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
