"""Entry point for `python -m tidelake` and `spark-submit`."""

import sys

from tidelake.cli import main

sys.exit(main())
