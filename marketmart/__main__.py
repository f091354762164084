import sys

from marketmart.cli import main

sys.exit(main())
