import sys

from tripweave.cli import main

sys.exit(main())
