"""Run a corpus job from the command line: ``python -m statloom.llm``."""

from statloom.cli import main
from statloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
