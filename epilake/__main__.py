"""Entry point for ``python -m epilake``."""

import sys

from epilake.cli import main

sys.exit(main())
