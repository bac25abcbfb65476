"""Entry point for ``python -m keytide`` and ``spark-submit keytide/__main__.py``."""

from keytide.cli import main

if __name__ == "__main__":
    main()
