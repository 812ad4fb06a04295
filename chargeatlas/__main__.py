import sys

from chargeatlas.cli import main

sys.exit(main())
