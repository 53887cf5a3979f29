from vaultline.cli import main

main()
