"""Entry point for ``python -m motormart`` and ``spark-submit``."""

from motormart.cli import main

raise SystemExit(main())
