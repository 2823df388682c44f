"""Entry point for ``python -m tonewire`` and spark-submit."""

from tonewire.cli import main

if __name__ == "__main__":
    main()
