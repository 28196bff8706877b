"""Entry point for ``python -m arpent``."""

from arpent.cli import main

if __name__ == "__main__":
    main()
