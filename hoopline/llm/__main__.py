"""``python -m hoopline.llm <job> <data_dir>`` runs one of the corpus jobs."""

from hoopline.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
