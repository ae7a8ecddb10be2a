from airlens.cli import main

raise SystemExit(main())
