"""``python -m regulus``: run the nightly reporting job (see ``regulus.cli``)."""

import sys

from regulus.cli import main

sys.exit(main())
