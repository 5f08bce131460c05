"""Run a job with ``python -m ordermill``, or by passing this file to ``spark-submit``."""

from ordermill.cli import main

if __name__ == "__main__":
    main()
