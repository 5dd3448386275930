"""Run with `python -m tradeloom`, or pass this file to spark-submit."""

from tradeloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
