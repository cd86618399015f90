"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m perilbook``."""

from perilbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
