import sys

from hiringlake.cli import main

sys.exit(main())
