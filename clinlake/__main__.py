"""The entry point for ``python -m clinlake`` and ``spark-submit``."""

from clinlake.cli import main

if __name__ == "__main__":
    main()
