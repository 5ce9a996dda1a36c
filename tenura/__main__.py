import sys

from tenura.cli import main

sys.exit(main())
