"""Run a corpus job from the command line."""

from staffgauge.cli import main
from staffgauge.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
