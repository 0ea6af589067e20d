"""Entry point for ``python -m docflow`` and for ``spark-submit``."""

from docflow.cli import main

if __name__ == "__main__":
    main()
