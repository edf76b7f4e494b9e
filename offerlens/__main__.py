import sys

from offerlens.cli import main

sys.exit(main())
