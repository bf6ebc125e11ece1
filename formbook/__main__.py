import sys

from formbook.cli import main

sys.exit(main())
