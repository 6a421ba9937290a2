"""Jobs for directory trees and file listings: usage reports, copy plans, mirrors and archives."""
