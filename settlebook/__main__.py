import sys

from settlebook.cli import main

sys.exit(main())
