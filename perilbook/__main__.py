"""Entry point for ``python -m perilbook``."""

from perilbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
