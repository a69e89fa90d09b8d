from studbook.cli import main

raise SystemExit(main())
