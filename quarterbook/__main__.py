"""Entry point for ``python -m quarterbook`` and ``spark-submit``."""

from quarterbook.cli import main

raise SystemExit(main())
