"""Entry point for ``python -m coldframe`` and ``spark-submit``."""

from coldframe.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
