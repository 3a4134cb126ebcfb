import sys

from tripcarbon.cli import main

sys.exit(main())
