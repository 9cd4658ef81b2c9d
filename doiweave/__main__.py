import sys

from doiweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
