"""Entity resolution for breeds that the source lists under more than one id."""
