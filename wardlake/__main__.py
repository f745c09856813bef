from wardlake.cli import main

raise SystemExit(main())
