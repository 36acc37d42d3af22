"""CLI entry point for `python -m vaultmere` and `spark-submit vaultmere/__main__.py`."""

from vaultmere.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
