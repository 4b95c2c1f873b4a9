"""Entry point for running a job with ``python -m holdfast`` or ``spark-submit``."""

from holdfast.cli import main

if __name__ == "__main__":
    main()
