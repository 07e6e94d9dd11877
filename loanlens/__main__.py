"""Entry point for ``python -m loanlens`` and for ``spark-submit``."""

from loanlens.cli import main

if __name__ == "__main__":
    main()
