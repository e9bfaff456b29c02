"""Run a text job from the command line: ``python -m haunts.llm <job> <corpus> <output_dir>``."""

from haunts.cli import main
from haunts.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
