"""Entry point for ``python -m hoopline`` and for spark-submit."""

from hoopline.cli import main

if __name__ == "__main__":
    main()
