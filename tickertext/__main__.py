from tickertext.cli import main

raise SystemExit(main())
