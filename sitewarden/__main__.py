"""Entry point for ``python -m sitewarden`` and spark-submit."""

from sitewarden.cli import main

if __name__ == "__main__":
    main()
