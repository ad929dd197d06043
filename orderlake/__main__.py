from orderlake.cli import main

raise SystemExit(main())
