"""Entry point for ``python -m linepack <job> ...``; can also be passed to ``spark-submit``."""

from linepack.cli import main

if __name__ == "__main__":
    main()
