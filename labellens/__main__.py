"""Run a job with ``python -m labellens`` or ``spark-submit``."""

from labellens.cli import main

if __name__ == "__main__":
    main()
