"""Entry point for `python -m callgauge` and for `spark-submit`."""

from callgauge.cli import main

if __name__ == "__main__":
    main()
