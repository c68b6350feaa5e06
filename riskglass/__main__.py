from riskglass.cli import main

main()
