import sys

from tablerecon.cli import main

sys.exit(main())
